"""Reusable DataFrame -> DataFrame operators. They take column names as arguments and know
nothing about games; the plans compose them into the star schema and the reports."""
