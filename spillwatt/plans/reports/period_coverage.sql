-- uses: kpi_totals
SELECT first_month, last_month, months FROM kpi_totals
