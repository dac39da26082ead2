"""Models trained on stored transactions and their review verdicts."""
