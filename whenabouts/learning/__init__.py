"""Machine learning models that complement the rule-based dating.

Supervised models hold out one title in five, selected by title checksum, so articles with the same
title never appear in both the training and holdout sets. Holdout labels are used only for reporting.
"""
