"""Jobs per subject: silver and gold layers, web, marketplace, retail and review analytics."""
