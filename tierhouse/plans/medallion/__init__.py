"""Medallion architecture: raw file ingestion (bronze), a cleaned star schema (silver) and a serving layer (gold)."""
