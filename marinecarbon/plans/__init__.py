"""Whole jobs over a data folder, the staged restartable run, and refreshes."""
