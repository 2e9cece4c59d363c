SELECT * FROM extract WHERE export_file IN (SELECT file_name FROM export_files)
