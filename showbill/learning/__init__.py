"""Forecasting, segmentation, recommendation and planning based on historical gigs."""
