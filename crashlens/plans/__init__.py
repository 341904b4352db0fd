"""Jobs composed from the operators: cleaning, the fact, reports, audits and the load."""
