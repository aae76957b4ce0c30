"""Reports on sales, customers, products, staff and receivables."""
