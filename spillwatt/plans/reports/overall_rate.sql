-- uses: kpi_totals
SELECT rate_pct FROM kpi_totals
