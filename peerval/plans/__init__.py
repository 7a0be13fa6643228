"""Wiring of the operators into runnable jobs over a folder of input tables."""
