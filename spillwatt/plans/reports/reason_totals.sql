-- uses: reason_breakdown
SELECT code, label, total FROM reason_breakdown
