"""Write-once storage for results and job progress on a shared file system."""
