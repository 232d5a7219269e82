"""Pipeline jobs, with one package per input type: sales exports, web listings and invoices."""
