"""End-to-end jobs. Each reads its inputs, runs operators and writes its results."""
