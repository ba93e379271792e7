"""Query plans: staging, the lake build, warehouse load, checks and reports."""
