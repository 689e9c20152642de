"""Jobs: compositions of operators over a source folder, and the warehouse build."""
