"""Configuration for the ICU mortality study, and the jobs that chain operators into persisted stages."""
