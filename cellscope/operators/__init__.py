"""DataFrame-to-DataFrame operators: cell KPIs, subscriber attributes and
billing, radio quality, dropped connections, web traffic features, the
subscriber profile, survey scores and data-quality checks."""
