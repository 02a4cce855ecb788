"""Employee audit rules, reports and analyses, implemented as DataFrame transformations."""
