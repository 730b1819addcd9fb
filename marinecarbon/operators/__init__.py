"""DataFrame-in, DataFrame-out steps of the attribution and its reports."""
