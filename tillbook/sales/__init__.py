"""Analyses of the sales history: subtotals, rankings, trends and prices."""
