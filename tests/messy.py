"""Generate small input tables with varied data quality issues at far higher rates than real data.

All names, tax IDs, addresses and malformed lines are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from spillwatt.sources.datasets import REGISTERED_DATASETS

IDS = [
    None,
    "",
    " ",
    "a",
    "A",
    "A ",
    "Ç",
    "HOT",
    "HOT",
    "HOT",
    "HOT",
    *(f"P{n}" for n in range(9)),
]
CODES = [None, "", "-", "c1", *(f"C{n}" for n in range(1, 13))]
NAMES = "Vento Sul|VENTO  SUL!|Vênto Sul I|Vento Sol|Serra Alta|Sera Alt|Ó|--".split(
    "|"
)
SUBJECTS = [
    None,
    "",
    "WAIVER",
    "Vencimento\t\n antecipado",
    "vencimento, antecipado",
    "ínadimpl",
]
REGIONS = [None, "", "?", "NE", "NE", "NE", "S"]
REASONS = [None, None, "", " ", "ENE", "ENE", "ene", "CNF", "CNF ", "REL", "PAR", "É"]
INVALID_NUMBERS = [None, "", "n/a", "-", "7,5", " ", "NaN", "inf"]
COMPANY_IDS = [None, "", "n/d", "0", "00", *(f"{n:014d}" for n in range(1, 11))]
# Midnight on the first date falls in a daylight saving gap in the test session's time zone.
DAYS = [
    datetime.fromisoformat(day)
    for day in (
        "2018-11-04",
        "2025-03-01",
        "2025-04-01",
        "2026-01-01",
        "2026-03-01",
        "2026-03-02",
    )
]
PERIODS = ["2025-03", "2025-12", "2026-01", "2026-02", "2026-03", "2026-04"]
FILE_PERIODS = ["", "../_x", "2025-03", *["2025-12", "2026-01", "2026-03"] * 2]


class DirtyDataGenerator(random.Random):
    """Random generator for field values, including null, malformed and inconsistently formatted ones."""

    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def measure(self, max_value=120):
        if self.random() < 0.12:
            return self.choice(INVALID_NUMBERS)
        value = self.choice(
            [
                0,
                self.randint(-3, max_value),
                self.randint(-2000, max_value * 1000) / 1000,
            ]
        )
        return self.choice(["{}", "{}", "{}", " {} ", "{:+}", "{:.6E}"]).format(value)

    def time(self):
        timestamp = self.choice(DAYS) + timedelta(minutes=30 * self.randint(-5, 8))
        timestamp += timedelta(seconds=self.choice([0] * 12 + [1, 600, 1799]))
        formats = ["{:%Y-%m-%d %H:%M:%S}"] * 12 + [
            "{:%Y-%m-%dT%H:%M:%S}",
            " {} ",
            "{:%Y-%m-%d}",
        ]
        return self.maybe(self.choice(formats).format(timestamp), 0.96)

    def company(self):
        digits = self.choice(COMPANY_IDS)
        if digits and len(digits) == 14 and self.random() < 0.5:
            return f" {digits[:2]}.{digits[2:5]}.{digits[5:8]}/{digits[8:12]}-{digits[12:]}"
        return digits

    def money(self, min_cents=0):
        cents = self.choice([0, *(self.randint(min_cents, 10**8) for _ in range(8))])
        return self.maybe(Decimal(cents) / 100, 0.96)

    def ids(self, count):
        return self.sample(range(-5, count * 4), count)


def _generate_sample(rng: DirtyDataGenerator) -> dict:
    n = rng.randrange(len(IDS))
    return {
        "id_subsistema": rng.choice(REGIONS),
        "nom_subsistema": rng.maybe(["?", "Nordeste", "Sul", None][n % 4]),
        "id_estado": rng.maybe("BA" if n % 5 else rng.choice([None, "?", "RN"])),
        "nom_estado": rng.maybe(rng.choice(["Bahia", "Ébano"]), 0.3),
        "nom_usina": rng.choice(
            [None, "", NAMES[n % len(NAMES)], NAMES[n % len(NAMES)]]
        ),
        "nom_tipousina": rng.choice([None, "?", "EOL", "UFV"]),
        "id_ons": IDS[n],
        "ceg": rng.choice(
            CODES[:3] + ([CODES[n % len(CODES)], f"B{n // 3}"] if n % 3 else [])
        ),
        "din_instante": rng.time(),
        "val_geracao": rng.measure(60),
        "val_geracaoreferencia": rng.measure(),
        "val_geracaoreferenciafinal": rng.maybe(rng.measure(), 0.3),
        "val_potenciainstalada": rng.measure(),
        "val_dispoperacional": rng.measure(),
        "val_dispsincronizada": rng.measure(),
        "val_capacidadeinstalada": rng.measure(),
        "val_fatorcapacidade": rng.measure(1),
        "cod_razaorestricao": rng.choice(REASONS),
        "cod_origemrestricao": rng.choice([None, "", "LOC", "SIS"]),
        "dsc_restricao": rng.choice([None, "", 'a;b "c"', "#x\\", '"', "é" * 3000]),
        "file_period": rng.choice(PERIODS),
    }


def _generate_samples(rng: DirtyDataGenerator, count: int) -> list[dict]:
    rows = [_generate_sample(rng) for _ in range(count)]
    return rows + rng.choices(rows, k=count // 10)


def _generate_series(rng: DirtyDataGenerator) -> list[dict]:
    series_names = ["cmo"] * 8 + ["pld", "interchange", "load", "ear", "ena", "CMO"]
    return [
        {
            "series_name": rng.choice(series_names),
            "id_subsistema": rng.choice([*REGIONS, "N"]),
            "id_destino": rng.choice([None, None, "NE", "SE"]),
            "din_instante": rng.time() if rng.random() < 0.97 else "soon",
            "val_medida": rng.measure(900),
        }
        for _ in range(700)
    ]


def _generate_raw_field(rng: DirtyDataGenerator, value: str | None) -> str:
    value = value or ""
    if ";" in value or '"' in value or rng.random() < 0.1:
        return '"' + value.replace('"', '""') + '"'
    return value


def _generate_published_files(rng: DirtyDataGenerator) -> tuple[list[dict], list[dict]]:
    files, lines = [], []
    extra_columns = [
        "dsc_restricao",
        "ID_ONS",
        "id_ons",
        "",
        "file_period",
        "a.b c",
        "x;y",
        "source",
    ]
    for file_id in rng.ids(50):
        dataset = rng.choice(REGISTERED_DATASETS)
        columns = [
            *dataset.required_columns,
            *rng.choice([[], [], extra_columns[:4], extra_columns[4:]]),
        ]
        columns = rng.choice([columns, columns, columns, columns[::-1], columns[1:]])
        header_fields = [f'"{name}"' if ";" in name else name for name in columns]
        header = rng.choice(["", "", "\ufeff"]) + rng.choice([";", ";", " ; "]).join(
            header_fields
        )
        files.append(
            {
                "file_id": file_id,
                "dataset": dataset.name if rng.random() < 0.95 else "other",
                "file_period": dataset.periods([rng.choice(FILE_PERIODS)])[0],
                "file_url": f"https://files.invalid/{file_id}.csv",
                "published_at": datetime(2026, 4, 1)
                + timedelta(days=rng.randint(-2, 1)),
                "header_line": rng.maybe(header, 0.93),
                "crlf": rng.random() < 0.3,
            }
        )
        for row in _generate_samples(rng, rng.choice([0, 20, 20, 20])):
            fields = [
                _generate_raw_field(rng, row.get(name, rng.choice([None, "x", "X"])))
                for name in columns
            ]
            row_variants = [fields] * 12 + [
                fields[1:],
                [*fields, ""],
                [],
                [" "],
                [""] * len(fields),
            ]
            lines.append(
                {"file_id": file_id, "line_text": ";".join(rng.choice(row_variants))}
            )
    lines.append({"file_id": 10**6, "line_text": "of no file"})
    return files, [line | {"line_id": n} for n, line in zip(rng.ids(len(lines)), lines)]


def _generate_log_line(rng: DirtyDataGenerator) -> str:
    if rng.random() < 0.1:
        return rng.choice(["", "  ", "\t"])
    optional_fields = {
        "url": "https://files.invalid/é.csv",
        "sha256": rng.choice(["aa", "bb", "cc", "AA", None]),
        "bytes": rng.choice([50_000, 1_250_000, 2**40, rng.randint(0, 10**8)]),
        "rows": rng.maybe(rng.randint(0, 2**33)),
        "status": rng.choice(["ok", "failed"]),
        "fetched_at": f"2026-01-0{rng.randint(1, 3)}T06:00:00+00:00",
        "Rows": {"unknown": [1, 2]},
    }
    fields = [
        ("source", rng.choice(["a", "a", "A", ""])),
        ("period", rng.choice(PERIODS[:3])),
    ]
    fields += rng.sample(sorted(optional_fields.items()), 6)
    rng.shuffle(fields)
    return rng.choice(["", " "]) + json.dumps(dict(fields)) + rng.choice(["", "\t"])


def _generate_registry_entry(rng: DirtyDataGenerator, entry_id: int) -> dict:
    return {
        "entry_id": entry_id,
        "ceg": rng.choice([*CODES[:-2], "D1", "D2", "D3"]),
        "plant_name": rng.maybe(
            rng.choice([*NAMES[:2], NAMES[4], "Vento Sul II", "a", "--"])
        ),
        "plant_type": rng.choice([None, "EOL", "UFV", "UHE"]),
        "capacity_mw": rng.maybe(Decimal(rng.choice(["0", "-1", "20.5", "300"]))),
        "uf": rng.choice([None, "BA", "BA", "BA", "RN"]),
        "lat": rng.maybe(rng.random()),
        "commercial_op_date": rng.maybe(date(2020, 1, 1)),
    }


def _generate_stake(rng: DirtyDataGenerator, stake_id: int) -> dict:
    ownership_pcts = ["0", "-5", "5", "19.9999", "20", "49.99", "50", "100", "100.01"]
    return {
        "stake_id": stake_id,
        "ceg": rng.choice([*CODES, "D1", "X"]),
        "cnpj": rng.company(),
        "razao_social": rng.choice([None, "", "Dona A", "Dona B"]),
        "ownership_pct": rng.maybe(Decimal(rng.choice(ownership_pcts))),
    }


def _generate_offer(rng: DirtyDataGenerator, offer_id: int) -> dict:
    quarter_boundary_dates = [date(2026, 3, 31), date(2026, 4, 1)]
    return {
        "offer_id": offer_id,
        "isin": rng.choice([None, "", " ", *(f"ZZ{n}" for n in range(25))]),
        "cnpj": rng.company() if rng.random() < 0.9 else "99",
        "volume": rng.money(),
        "issue_date": rng.choice(
            [None, date(2020, 1, 1), date(2024, 6, 1), *quarter_boundary_dates]
        ),
        "maturity": rng.choice(
            [None, date(2030, 1, 1), date(2031, 12, 31), *quarter_boundary_dates]
        ),
        "guarantees": rng.choice([None, [], [None], ["shares", "shares"]]),
        "lei12431_flag": rng.choice([None, True, False]),
    }


def _generate_filing(rng: DirtyDataGenerator, filing_id: int) -> dict:
    figures = {name: rng.money() for name in ("revenue", "interest", "debt")}
    return {
        "filing_id": filing_id,
        "cnpj": rng.company() if rng.random() < 0.95 else "77",
        "razao_social": rng.choice([None, None, "", "Nome A", "Nome B"]),
        "cvm_code": rng.maybe(str(rng.randint(1, 3)), 0.1),
        "sector": rng.maybe("generation", 0.02),
        "doc_type": rng.choice(["ITR", "ITR", "ITR", "DFP", "IPE", "itr"]),
        "period_end": rng.maybe(
            date(2024, 10, 1) + timedelta(days=rng.randint(0, 540))
        ),
        "filed_at": datetime(2026, 4, 1)
        + timedelta(days=rng.choice([-400, -365, -30, -1, 0, 9])),
        "figures": rng.maybe(figures | {"ebitda": rng.money(-(10**8) // 2)}, 0.96),
        "subject": rng.choice(SUBJECTS) if rng.random() < 0.97 else "da Inadimplência",
    }


def _generate_position(rng: DirtyDataGenerator, position_id: int) -> dict:
    return {
        "position_id": position_id,
        "cnpj": rng.maybe(rng.company(), 0.5),
        "isin": rng.choice(
            [None, "", "unknown", " zz1", *(f"ZZ{n}" for n in range(8))]
        ),
        "principal": rng.money(-1000),
    }


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = DirtyDataGenerator(seed)
    files, lines = _generate_published_files(rng)
    return {
        "curtailment_wind": _generate_samples(rng, 1500),
        "curtailment_solar": _generate_samples(rng, 700),
        "generation_hourly": _generate_samples(rng, 700),
        "availability_hourly": _generate_samples(rng, 700),
        "subsystem_series": _generate_series(rng),
        "published_files": files,
        "published_lines": lines,
        "manifest_log": [
            {"line_no": n, "line_text": _generate_log_line(rng)} for n in rng.ids(120)
        ],
        "plant_registry": [_generate_registry_entry(rng, n) for n in rng.ids(40)],
        "plant_owners": [_generate_stake(rng, n) for n in rng.ids(45)],
        "debenture_offers": [_generate_offer(rng, n) for n in rng.ids(70)],
        "company_filings": [_generate_filing(rng, n) for n in rng.ids(600)],
        "loan_book": [_generate_position(rng, n) for n in rng.ids(60)],
    }
