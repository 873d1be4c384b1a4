"""DataFrame-to-DataFrame operators: filters, grouped reports, rankings,
exploration, current state, audits, sketches and customer analytics."""
