"""Plans of the sales star: typed view, star tables, audits and reports."""
