"""Performance, risk, exposure and attribution of securities and portfolios."""
