"""Normalize wide budget and forecast sheets and workbooks into dated, labelled cells."""
