"""Fare model training, validation and monitoring, plus smaller demand and tipping models."""
