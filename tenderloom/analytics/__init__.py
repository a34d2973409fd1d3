"""Reports on spending, suppliers, timing and prices. Each takes the flat extract and counts every contract once."""
