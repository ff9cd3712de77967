SELECT dept_id, dept_name, city_id FROM dept
