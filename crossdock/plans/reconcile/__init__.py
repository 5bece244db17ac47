"""Reconcile the new database against the old one, from cheap estimates to exact comparisons."""
