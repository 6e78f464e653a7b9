"""Forecasting, prediction, segmentation and recommendation models. No model trains on data past its cutoff."""
