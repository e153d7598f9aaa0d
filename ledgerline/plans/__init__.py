"""The models, checks, reports and analyses, as DataFrame-to-DataFrame functions."""
