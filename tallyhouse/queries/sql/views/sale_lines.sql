SELECT * FROM dated_lines WHERE entity = 'salesorder'
