"""Jobs and reports for document dates, families, tags, custodians and files."""
