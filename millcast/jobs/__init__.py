"""Individual pipeline steps. Each job reads its inputs from a workspace and writes its output tables."""
