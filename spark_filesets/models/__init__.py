"""Models for predicting transfer durations, transfer failures and object rewrites, and for detecting anomalies."""
