"""DataFrame-to-DataFrame steps: staging, the order fact, reports and checks."""
