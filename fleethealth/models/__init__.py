"""Remaining-useful-life learners: a regression forest and a data-parallel LSTM."""
