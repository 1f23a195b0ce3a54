"""Whole jobs (read once, write three results) and the catalogue of named
queries over a data folder."""
