SELECT annotation_id, image_path, split FROM valid_annotations
