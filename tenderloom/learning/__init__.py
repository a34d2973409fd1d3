"""Machine learning models for contract categories, prices, buyer segments, monthly volumes and anomalous awards."""
