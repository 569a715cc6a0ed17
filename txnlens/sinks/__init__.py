"""Writers that publish output atomically and never delete existing files."""
