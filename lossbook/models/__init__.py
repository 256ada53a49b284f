"""Probability of default (PD) models: training, persistence and scoring."""
