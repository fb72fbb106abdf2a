"""Learners, cross-validation, the saved model bundle and scoring."""
