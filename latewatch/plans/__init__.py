"""Reports, audits and jobs composed from the operators."""
