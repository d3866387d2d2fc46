"""Jobs: the refresh chain with its writes, and one job per report, check or
diagnostic that reads a folder of layer tables."""
