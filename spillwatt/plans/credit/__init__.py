"""The financial impact of curtailment on companies and their lenders."""
