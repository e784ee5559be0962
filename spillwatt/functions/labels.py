"""Display labels for codes and null values."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "?"

# The grid operator's restriction reasons and their display names.
REASON_LABELS = {
    "ENE": "Energético (sobreoferta)",
    "CNF": "Confiabilidade",
    "REL": "Indisp. externa (rede)",
    "PAR": "Contrato de conexão",
}


def fill_unknown(col_name: str) -> Column:
    """Replace nulls with a question mark."""
    return F.ifnull(col_name, F.lit(UNKNOWN))


def reason_label(code_col: str) -> Column:
    """Map a restriction reason code to its display name, leaving unknown codes unchanged."""
    labels = F.create_map(*map(F.lit, chain.from_iterable(REASON_LABELS.items())))
    return F.coalesce(F.try_element_at(labels, code_col), code_col)


def state_label(name_col: str, code_col: str) -> Column:
    """Format a state as ``name (code)``."""
    return F.format_string("%s (%s)", fill_unknown(name_col), fill_unknown(code_col))
