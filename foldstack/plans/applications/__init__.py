"""Jobs for the current loan applications: cleaning, feature engineering, encoding and fold assignment."""
