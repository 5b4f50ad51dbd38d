"""The migration jobs, the end-to-end runs that chain them, and reports that audit a migration."""
