SELECT dataset, file_name, content AS line FROM {{upload_lines}} WHERE is_current
