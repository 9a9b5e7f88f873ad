"""Jobs over raw feed files. A drop is one shop's five JSON files, and record ids are scoped to their drop."""
