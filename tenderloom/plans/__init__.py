"""The star schema and third normal form (3NF) models, and the DataFrame plans that build them from flat rows."""
