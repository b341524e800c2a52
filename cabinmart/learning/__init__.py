"""ML models trained on the fact tables: cancellation risk, demand, fares, customer segments and anomaly detection."""
