"""Ingestion of raw exports, standard-format CSV files and the funder's code list."""
