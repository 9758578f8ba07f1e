"""DataFrame-to-DataFrame operators: staging, revenue, marts, analytics, checks, rules."""
