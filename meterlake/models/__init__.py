"""Models trained on valid trips: fares, durations, tips, payments, demand and anomalies."""
