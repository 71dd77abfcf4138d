"""DataFrame-to-DataFrame operators of the headline lake."""
