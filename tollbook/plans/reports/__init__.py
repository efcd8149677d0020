"""Standard KPI reports on the booked ledger, and the jobs that publish them."""
