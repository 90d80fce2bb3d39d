"""Analyses of the stored sales by time, product, customer and basket."""
