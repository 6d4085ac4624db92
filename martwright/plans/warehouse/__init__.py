"""The SCD Type 2 warehouse loaded from the ledger, and the reports and models built on its sales data."""
