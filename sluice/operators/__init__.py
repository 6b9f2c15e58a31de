"""DataFrame operators: dedupe, write modes, data tests, metrics, ordered scans, compares."""
