"""The order ledger: four normalised tables and their change request queue."""
