"""Predictive models built on the fact tables. Each is trained on earlier data and evaluated on later data."""
