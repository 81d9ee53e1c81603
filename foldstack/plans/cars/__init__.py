"""Jobs for used-car listings: exploratory analysis, preprocessing and the stacked price model."""
