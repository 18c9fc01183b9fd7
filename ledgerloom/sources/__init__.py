"""Readers for Parquet tables, xlsx workbooks, ERP exports, extract files and the ERP database."""
