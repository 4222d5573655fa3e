SELECT * FROM augmentation
