"""Reports over the raw tables and the star schema: data-quality checks, catalogue
validation, series analytics, prices and promotions, genres and portfolios."""
