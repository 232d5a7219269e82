"""Extract invoices from text, validate them and route suspect ones to review."""
